"""Jobs that prepare text for language-model training: cleaning, duplicates, tokens, packing and vector search."""
