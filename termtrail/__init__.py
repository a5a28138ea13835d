"""Academic trajectories, Markov chains and next-state forecasts on Apache Spark."""

__version__ = "0.1.0"
