"""DataFrame-in, DataFrame-out building blocks.

Operators share the same column conventions: `user_id` and `item_id` (string or integer), a numeric `rating`, and
`features` for a factor vector.
"""
