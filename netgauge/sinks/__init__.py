"""Result sinks: append, insert-if-absent, keyed snapshots, and the stored result layout."""
