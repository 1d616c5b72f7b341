"""voteworth: review-helpfulness analytics on Spark.

The library cleans product-review tables, joins them to a product catalogue,
reports how helpful votes vary with price, rating, text length, photos and
time, ranks keywords with TF-IDF and trains a logistic-regression
helpfulness classifier. Every operator is a DataFrame-to-DataFrame function
built from Spark's own relational and MLlib operators, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
