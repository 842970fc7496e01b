"""The sales models and the jobs that build, validate and schedule them."""
