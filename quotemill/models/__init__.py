"""Models fitted to prices: factors, volatility, risk profiles, regimes and bad prints."""
