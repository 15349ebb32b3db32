"""DataFrame transformations. They reference no storage paths and can be chained with ``DataFrame.transform``."""
