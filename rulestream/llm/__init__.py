"""Operations for preparing language-model training data: filters, near-duplicate search, mixing, tokenising."""
