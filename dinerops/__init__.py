"""Set-based Spark jobs for restaurant operations data.

The library turns a feed of business procedure calls (bookings, cancellations,
pre-orders, order lines, dining-table and ingredient changes) into one outcome per
call plus the new state of every table the calls change, and adds the key
migration, re-runnable loads, integrity checks, access audit and reports that go
with that data.  Everything is expressed with DataFrame operators so Catalyst and
adaptive execution plan the work.
"""

__all__ = ["session"]
