"""Statistical and machine learning models of production and exchange rates."""
