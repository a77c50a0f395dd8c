"""DataFrame operators. Each processes all clients in one query plan and saves no results."""
