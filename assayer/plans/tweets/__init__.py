"""Text classification of tweets into six topics."""
