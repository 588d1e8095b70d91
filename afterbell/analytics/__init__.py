"""Analytics reports built from bars and quotes.

Input conventions: `bars` must be deduplicated unless a docstring says otherwise. Return rows
come from `returns.return_rows`, daily returns from `returns.usable_days`, and the
ticker-to-region mapping from `instruments.map_tickers_to_regions`.
"""
