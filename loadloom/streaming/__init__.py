"""Tables updated incrementally as data arrives.

Readings can arrive arbitrarily late, so a watermark could never evict state. The jobs therefore keep their
state in stored tables: each batch reads only the affected days, then recomputes and upserts only the
affected keys. Memory use does not grow with the history, and batch processing is idempotent.
"""
