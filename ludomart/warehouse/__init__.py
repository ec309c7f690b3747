"""The raw, staging and marts layers of the warehouse and the jobs that maintain them."""
