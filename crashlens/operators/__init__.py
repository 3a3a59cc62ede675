"""DataFrame building blocks: curation, reshaping, counting and ranking, and
whole-row operators (distinct rows, surplus copies, newest version per key)."""
