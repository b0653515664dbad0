"""Reading the landing table, the state lookup and the CSV drop zone; writing models."""
