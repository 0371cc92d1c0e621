"""takerflow: taker buy/sell volume analytics for crypto trades, as Spark jobs.

Landed trade messages and REST poll responses are typed, quarantined and deduplicated, summed into
gap-free one-minute taker volume bars, loaded into a latest-wins bar store and served to range
requests. See ``takerflow.plans`` for the jobs and ``python -m takerflow --help`` to run one.
"""
