"""Generic DataFrame operators; they know nothing about either data domain."""
