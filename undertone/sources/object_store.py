"""Session settings for ``s3a://`` paths, which all readers and writers accept like any other path."""


def build_s3_settings(
    endpoint: str | None = None, region: str | None = None
) -> dict[str, str]:
    """Build Spark settings for S3, or for an S3-compatible store at ``endpoint``. The bucket must exist.

    Credentials are intentionally omitted. The S3A connector resolves them from ``AWS_ACCESS_KEY_ID`` and
    ``AWS_SECRET_ACCESS_KEY`` or the instance's IAM role, so they never appear in settings, checkpoints or logs.
    """
    settings = {"impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}
    if endpoint:
        settings |= {"endpoint": endpoint, "path.style.access": "true"}
    if region:
        settings["endpoint.region"] = region
    return {f"spark.hadoop.fs.s3a.{key}": value for key, value in settings.items()}
