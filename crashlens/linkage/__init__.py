"""Record linkage: match related records whose keys or spellings differ."""
