"""Word count jobs over lines of text."""
