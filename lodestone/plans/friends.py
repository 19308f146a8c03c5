"""Friend-graph jobs over the ``friend_lists`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import communities as C
from lodestone.operators import friends as FR
from lodestone.operators import graph as G
from lodestone.sources.sinks import write_delimited
from lodestone.sources.tables import read_table

HOPS_SOURCE = "user1"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists")


def parse_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges ``(user_id, friend_id)``."""
    return FR.edges_from_lines(_lines(spark, tables_dir))


def friend_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed friend, the sorted users who list them."""
    return FR.inverted_index(parse_friend_lists(spark, tables_dir))


def friend_co_occurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of users who both list the same friend, with that friend."""
    return FR.co_occurrence_pairs(parse_friend_lists(spark, tables_dir))


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair with a friend in common, the sorted shared friends."""
    return FR.common_friends_of(parse_friend_lists(spark, tables_dir))


def friend_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten suggestions per user, by number of shared friends."""
    numbered, names = FR.number_ids(parse_friend_lists(spark, tables_dir))
    return FR.restore_ids(FR.recommendations(numbered.checkpoint(), 10), names, "user_id", "candidate_id")


def mutual_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users who list each other."""
    return FR.mutual_pairs(parse_friend_lists(spark, tables_dir))


def friend_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node of the undirected friend graph with its component's smallest id."""
    return G.connected_components(parse_friend_lists(spark, tables_dir))


def friend_hops_from_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest friend-list steps from ``user1`` to every reachable id."""
    return G.hops_from(parse_friend_lists(spark, tables_dir), HOPS_SOURCE)


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's influence: being listed by influential users who list few others counts most."""
    return G.page_rank(parse_friend_lists(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with the community it is closely linked in, named by the community's smallest id."""
    numbered, names = FR.number_ids(parse_friend_lists(spark, tables_dir))
    return FR.restore_ids(C.communities(numbered), names, "user_id", "community_id")


def write_friend_edges(spark: SparkSession, tables_dir: str, edges_dir: str, quarantine_dir: str) -> None:
    """Edges as a Parquet table; lines without ':' to a quarantine table."""
    lines = _lines(spark, tables_dir)
    FR.edges_from_lines(lines).write.mode("errorifexists").parquet(edges_dir)
    FR.malformed_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)


def write_inverted_index(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """``friend<TAB>comma-joined users`` lines."""
    index = friend_inverted_index(spark, tables_dir)
    write_delimited(index, out_dir, ["friend_id", F.array_join("users", ",")])


def write_common_friends(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """``user_a<TAB>user_b<TAB>comma-joined friends`` lines."""
    write_delimited(common_friends(spark, tables_dir), out_dir, ["user_a", "user_b", F.array_join("friends", ",")])


_EDGES = """
with lines as (select distinct file_path, line_no, line from friend_lists),
v as (select substr(line, 1, instr(line, ':') - 1) as user_id, substr(line, instr(line, ':') + 1) as rest
      from lines where instr(line, ':') > 0),
e as (select distinct user_id, friend_id from (select user_id, unnest(string_split(rest, ',')) as friend_id from v)
      where friend_id <> '')
"""

PARSE_FRIEND_LISTS_SQL = _EDGES + "select user_id, friend_id from e"

FRIEND_INVERTED_INDEX_SQL = _EDGES + """
select friend_id, list_sort(list(user_id)) as users, count(*)::bigint as n_users from e group by friend_id
"""

FRIEND_CO_OCCURRENCE_PAIRS_SQL = _EDGES + """
select a.user_id as user_a, b.user_id as user_b, a.friend_id
from e a join e b on a.friend_id = b.friend_id and a.user_id < b.user_id
"""

COMMON_FRIENDS_SQL = _EDGES + """
select a.user_id as user_a, b.user_id as user_b, list_sort(list(a.friend_id)) as friends, count(*)::bigint as n_common
from e a join e b on a.friend_id = b.friend_id and a.user_id < b.user_id
group by a.user_id, b.user_id
"""

FRIEND_RECOMMENDATIONS_SQL = _EDGES + """,
c as (select a.user_id as u, b.user_id as v, count(*)::bigint as common_count
      from e a join e b on a.friend_id = b.friend_id and a.user_id <> b.user_id group by 1, 2),
f as (select * from c where not exists (select 1 from e where e.user_id = c.u and e.friend_id = c.v))
select u as user_id, v as candidate_id, common_count, rank::int as rank from (
  select *, row_number() over (partition by u order by common_count desc, v) as rank from f
) where rank <= 10
"""

MUTUAL_FRIEND_PAIRS_SQL = _EDGES + """
select a.user_id as user_a, a.friend_id as user_b from e a join e b
on a.user_id = b.friend_id and a.friend_id = b.user_id where a.user_id < a.friend_id
"""


FRIEND_CONNECTED_COMPONENTS_SQL = _EDGES + """,
nodes as (select user_id as node from e union select friend_id from e),
und as (select user_id as src, friend_id as dst from e union select friend_id, user_id from e),
recursive_reach as (
  with recursive walk(node, label) as (
    select node, node from nodes
    union
    select u.dst, w.label from walk w join und u on w.node = u.src
  )
  select node, min(label) as component_id from walk group by node
)
select node as user_id, component_id from recursive_reach
"""

FRIEND_HOPS_FROM_USER_SQL = _EDGES + """,
n as (select count(*) as cnt from (select user_id from e union select friend_id from e)),
dist as (
  with recursive bfs(user_id, hops) as (
    select 'user1', 0
    union
    select e.friend_id, b.hops + 1 from bfs b join e on e.user_id = b.user_id where b.hops < (select cnt from n)
  )
  select user_id, min(hops)::int as hops from bfs group by user_id
)
select * from dist
"""
