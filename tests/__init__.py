"""Library test suite. All inline test data, including names and addresses, is synthetic."""
