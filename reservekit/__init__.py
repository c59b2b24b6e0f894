"""Loss reserving on Spark.

From a property and casualty book (policies, claim headers, the claim
transaction ledger and an answer key of true ultimates) this package builds
exposure and earned premium, values the ledger as of a date, builds paid and
incurred loss triangles, estimates development factors and chain ladder
reserves, grades them against known outcomes, and checks the data on the way.

Every operator is a function from DataFrames to a DataFrame made of Spark's
built-in expressions; jobs in :mod:`reservekit.plans` compose them over a book
folder.
"""

__version__ = "0.1.0"
