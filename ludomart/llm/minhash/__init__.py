"""Near-duplicate document detection using MinHash signatures of word shingles."""
