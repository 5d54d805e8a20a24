"""Per-site catalogue fragments: row and column placement rules, and file I/O."""
