"""DataFrame-to-DataFrame operators: words, matrices, links, pages, articles, the store."""
