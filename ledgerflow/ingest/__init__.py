"""Parse CSV lines with unknown layouts into typed client and invoice rows."""
