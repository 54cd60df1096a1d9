"""Model state that is shipped to Spark tasks: weights, optimizers and learning rate schedules."""
