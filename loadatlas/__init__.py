"""Spark jobs for regional electric-vehicle charging demand.

The package apportions modelled hourly charging load and port counts from
census block groups to places, utilities or states through weighted
crosswalks, prepares census demographic tables and boundary tables, and
audits the delivered inputs. Every job is a DataFrame plan that Spark
optimises and distributes; see ``README.md`` for the list of jobs.
"""

__version__ = "0.1.0"
