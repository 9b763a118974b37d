"""Box-office and career reports over the silver tables."""
