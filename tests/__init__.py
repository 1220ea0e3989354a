"""Library tests. Set the TEST_DATA_DIR environment variable to the directory of sample tables."""
