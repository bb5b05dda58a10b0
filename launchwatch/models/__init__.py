"""Models trained on launch data. Feature engineering, training and scoring all run on Spark."""
