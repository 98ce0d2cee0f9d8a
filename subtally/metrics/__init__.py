"""Business metrics computed from the marts.

All metrics share these definitions:

* **Revenue** is the sum of paid amounts, net of refunds, which are negative.
* A **payer** has at least one paid invoice with a positive amount.
* A subscription is **live** from its start date (inclusive) to its effective end (exclusive).
* A user is **active** on any day they have an event.
* A user's **channel** is the traffic source of their first visit.
* Rates are unrounded fractions, and null where the denominator is empty.
"""
