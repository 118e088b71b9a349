"""DataFrame-to-DataFrame operators of the credit-risk workload."""
