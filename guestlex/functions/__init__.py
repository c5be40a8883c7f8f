"""Column expressions for tokenization, mapping lexicon entries to votes, and basic arithmetic."""
