"""DataFrame -> DataFrame operators: records, pages, domains, graph,
communities, liveness and health."""
