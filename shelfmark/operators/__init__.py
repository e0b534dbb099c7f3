"""DataFrame transformations. They write nothing except temporary data used to truncate lineage."""
