"""DataFrame -> DataFrame steps; each composes with ``DataFrame.transform``."""
