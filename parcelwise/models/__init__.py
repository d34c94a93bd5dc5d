"""The delivery-time neural network: numerical routines, serialization and Spark inference."""
