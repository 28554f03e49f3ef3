"""Reading and writing CSV text and files, and publishing catalog tables."""
