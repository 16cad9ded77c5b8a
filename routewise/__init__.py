"""Delivery-route service compliance on Spark.

From a stop schedule, invoice lines, no-sale surveys, a route calendar and a territory
lookup, the library works out which customers were due a visit on the last workday and
labels each one as served, served on another recent day, explained by a survey, or
missed. Every step is a DataFrame operator; the whole worksheet is one lazy plan that
takes its run time as a parameter and never reads the clock.
"""

from routewise.runs import RunSchedule

__all__ = ["RunSchedule"]
