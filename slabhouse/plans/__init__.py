"""Business logic expressed as DataFrame transformations. Plans never write to the warehouse."""
