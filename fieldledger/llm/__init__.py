"""Training-data jobs over a corpus of documents and web pages."""
