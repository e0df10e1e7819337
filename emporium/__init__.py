"""emporium: a marketplace sales warehouse built on Spark DataFrames.

Raw exports of orders, items, payments, reviews, customers, products and
sellers are loaded under declared schemas, cleaned into a staging layer and
shaped into a dimensional model (four dimensions, three facts at their own
grain).  On top of the model sit data-quality checks, named business measures
that can be sliced by any dimension attribute, and report datasets.
"""

__version__ = "0.1.0"
