"""Pipeline orchestration, including staging of intermediate results to avoid recomputation."""
