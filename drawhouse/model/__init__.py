"""The star schema: staging, validation and transformation of raw rows into dimensions and facts."""
