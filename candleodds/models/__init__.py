"""Train, evaluate, register and apply models that predict the probability of a market resolving YES."""
