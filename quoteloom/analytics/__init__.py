"""Market analytics over the tick log: closing prices, indicators, risk and correlations between instruments."""
