"""Jobs that turn raw text collections into training data: cleaning, deduplication, search and mixing."""
