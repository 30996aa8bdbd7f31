"""ledgerline: a Spark-native card-payments sales warehouse.

Raw exports of transactions, companies, users, cards and products are cleaned
through bronze, silver and gold layers and answered with reporting jobs.  Every
job is a DataFrame function made of built-in Spark operators, so Catalyst plans
it and it scales out with the cluster.
"""

from ledgerline.session import configure_session, storage_root

__all__ = ["configure_session", "storage_root"]
