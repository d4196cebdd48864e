"""DataFrame-to-DataFrame transformations: pages to ticks to bars, and the building blocks behind them."""
