"""DataFrame operators: line parsing, row guards, aggregates, de-duplication
and ranking."""
