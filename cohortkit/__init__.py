"""cohortkit: customer segmentation and campaign response scoring on Spark.

The package works on wide tables of coded person attributes described by a
feature dictionary.  It profiles and cleans the attributes, compares a customer
base with the general population (PCA and k-means), and trains and applies
classifiers that rank campaign recipients by their likelihood of responding.

Layout:

* ``sources``   - reading the person tables, the dictionary, CSV and snapshots.
* ``functions`` - column expressions: unknown codes, recodes, splits, dates.
* ``operators`` - DataFrame operators: profiles, shares, fences, imputation,
  feature selection, segmentation and response models.
* ``plans``     - end-to-end jobs that read a data folder and return a table.
* ``streaming`` - Structured Streaming jobs over the campaign record feed.
"""

__version__ = "0.1.0"
