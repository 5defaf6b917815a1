"""DataFrame operators: rollup, balance, routing, last write wins, serving and reports."""
