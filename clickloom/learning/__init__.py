"""Machine learning models for site traffic and e-commerce clickstreams."""
