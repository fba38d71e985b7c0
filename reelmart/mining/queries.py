"""Market basket and graph queries over a full archive."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.mining.accounts import link_accounts
from reelmart.mining.baskets import Baskets
from reelmart.mining.centrality import rank_products
from reelmart.mining.itemsets import mine_frequent_itemsets, mine_pair_rules
from reelmart.plans.cleaning import customer_lines, extract_logs, flag_reviews
from reelmart.sources.archive import Archive


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared phone numbers or IP addresses."""
    archive = Archive(spark, data_dir)
    return link_accounts(flag_reviews(archive.reviews), extract_logs(archive.logs))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear on at least five invoices, with confidence and lift."""
    return mine_pair_rules(_load_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets that appear on at least ten invoices and have support of at least 1/500."""
    return mine_frequent_itemsets(_load_baskets(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return rank_products(_load_baskets(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(customer_lines(Archive(spark, data_dir).purchases))
