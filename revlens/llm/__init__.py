"""Jobs that prepare text, vectors, web pages and chat logs for language-model training."""
