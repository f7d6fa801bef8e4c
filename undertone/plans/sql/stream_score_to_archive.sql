SELECT cleaned_text AS CleanedTweets, raw_text AS Tweets, polarity AS PolarityScore FROM $scored_messages
