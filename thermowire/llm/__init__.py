"""Operations on text corpora: cleaning, deduplication, filtering and mixing of training data."""
