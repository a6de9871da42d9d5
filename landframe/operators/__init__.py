"""DataFrame -> DataFrame operators over scene catalogs and pixel tables."""
