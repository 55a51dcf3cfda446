"""A consolidation plan carries all the milk, overfills nothing and saves trucks and freight."""

import random

import pytest

from milkrun.analytics import queries, routes
from milkrun.operators.ordered import HOT_GROUP_ROWS, OrderedGroups
from milkrun.sources.extract import Extract
from milkrun.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.rows import pickup, producer, collect_sorted_tuples, vehicle, write_extract

DELIVERIES_SQL = """
    SELECT
        data_hora_coleta::DATE AS data_operacao,
        id_cooperado,
        id_veiculo,
        sum(volume_coletado_l) AS litres
    FROM fact_coleta
    SEMI JOIN dim_cooperado USING (id_cooperado)
    WHERE data_hora_coleta IS NOT NULL AND volume_coletado_l > 0 AND distancia_percorrida_km > 0
        AND id_veiculo IN (
            SELECT id_veiculo FROM dim_veiculo
            GROUP BY ALL HAVING max(capacidade_carga_l) > 0 AND max(custo_fixo_km) > 0
        )
    GROUP BY ALL
"""
PLAN_VIOLATIONS_SQL = """
    WITH loads AS (
        SELECT planned_id_veiculo AS id_veiculo, data_operacao, sum(litres) AS litres
        FROM plan WHERE planned_id_veiculo IS NOT NULL GROUP BY ALL
    ),
    on_duty AS (
        SELECT id_veiculo, data_operacao, max(capacidade_carga_l) AS tank
        FROM plan JOIN dim_veiculo USING (id_veiculo) GROUP BY ALL
    )
    FROM loads LEFT JOIN on_duty USING (id_veiculo, data_operacao)
    WHERE tank IS NULL OR litres > tank + 1e-6
"""


def assert_plan_is_feasible(plan, data_dir):
    delivered = plan.select("data_operacao", "id_cooperado", "id_veiculo", "litres")
    assert_same_rows(delivered.toArrow(), run_sql(data_dir, DELIVERIES_SQL))
    assert run_sql(data_dir, PLAN_VIOLATIONS_SQL, plan=plan).num_rows == 0


def test_half_empty_trucks_of_one_town_merge_onto_the_cheaper(spark, tmp_path):
    loads = [(1, 1, 2500.0), (2, 2, 2500.0), (3, 3, 100.0), (4, 3, 9000.0)]
    data = write_extract(
        tmp_path,
        dim_cooperado=[
            producer(1),
            producer(2),
            producer(3, town="Luz"),
            producer(4, town="Luz"),
        ],
        dim_veiculo=[vehicle(1, cost=6.0), vehicle(2, cost=3.0), vehicle(3, cost=8.0)],
        fact_coleta=[
            pickup(farm=farm, truck=truck, litres=load) for farm, truck, load in loads
        ],
    )

    plan = queries.route_consolidation_plan(spark, data)

    shown = plan.select(
        "id_cooperado", "action", "planned_id_veiculo", "planned_freight_rs"
    )
    assert collect_sorted_tuples(shown) == [
        (1, "move", 2, 30.0),
        (2, "keep", 2, 30.0),
        (3, "keep", 3, 80.0),
        (4, "extra_trip", None, 80.0),
    ]
    assert collect_sorted_tuples(queries.route_consolidation_savings(spark, data)) == [
        ("Arcos", 2, 1, 0, 5000.0, 0.0, 90 / 5000, 60 / 5000),
        ("Luz", 1, 3, 2, 9100.0, 9000.0, 160 / 9100, 160 / 9100),
    ]


def test_no_farm_moves_unless_that_parks_a_truck_or_relieves_one(spark, tmp_path):
    loads = [(1, 1, 3000.0), (2, 2, 1500.0), (3, 2, 3000.0), (4, 2, 600.0)]
    data = write_extract(
        tmp_path,
        dim_cooperado=[producer(farm) for farm, _, _ in loads],
        dim_veiculo=[vehicle(1, cost=3.0), vehicle(2, cost=6.0)],
        fact_coleta=[
            pickup(farm=farm, truck=truck, litres=load) for farm, truck, load in loads
        ],
    )

    plan = queries.route_consolidation_plan(spark, data).select(
        "id_cooperado", "action"
    )

    assert collect_sorted_tuples(plan) == [
        (1, "keep"),
        (2, "keep"),
        (3, "keep"),
        (4, "move"),
    ]


def test_litres_decide_the_plan_and_not_the_number_of_farms_or_trucks(spark, tmp_path):
    long_route = [pickup(farm=farm, truck=0, litres=10.0) for farm in range(401)]
    many_trucks = [
        pickup(farm=n, truck=n, time="2025-01-02", litres=10.0) for n in range(1000)
    ]
    data = write_extract(
        tmp_path,
        dim_cooperado=map(producer, range(1000)),
        dim_veiculo=map(vehicle, range(1000)),
        fact_coleta=long_route + many_trucks,
    )

    plan = queries.route_consolidation_plan(spark, data)

    first, second = (plan.filter(f"day(data_operacao) = {day}") for day in (1, 2))
    assert collect_sorted_tuples(first.groupBy("action").count()) == [("keep", 401)]
    assert second.select("planned_id_veiculo").distinct().count() <= 3


def test_splitting_routes_and_areas_among_tasks_changes_nothing(
    spark, settings, odd_dir
):
    data = Extract(spark, odd_dir)
    whole = routes.consolidate_routes(data.pickups, data.producers, data.vehicles)

    settings(
        {HOT_GROUP_ROWS: 1, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )

    assert collect_sorted_tuples(
        routes.consolidate_routes(data.pickups, data.producers, data.vehicles)
    ) == collect_sorted_tuples(whole)
    assert_plan_is_feasible(whole, odd_dir)


def test_the_plan_saves_trucks_and_freight_on_the_sample(spark, medium_dir):
    plan = queries.route_consolidation_plan(spark, medium_dir)

    assert_plan_is_feasible(plan, medium_dir)
    trucks, freight, left_behind = plan.selectExpr(
        "count(DISTINCT planned_id_veiculo, data_operacao)"
        " / count(DISTINCT id_veiculo, data_operacao)",
        "sum(planned_freight_rs) / sum(freight_rs)",
        "sum(IF(action = 'extra_trip', litres, 0)) / sum(litres)",
    ).first()
    assert trucks < 0.9 and freight < 0.97 and left_behind < 0.05


def write_single_municipality_extract(folder, trucks):
    draw = random.Random(trucks)
    tanks = (5000, 10000)
    costs = (2.0, 3.0, 4.0)
    loads = (300.0, 700.0, 1100.0, 1900.0, 4400.0)
    return write_extract(
        folder,
        dim_cooperado=map(producer, range(2 * trucks)),
        dim_veiculo=[
            vehicle(n, tank=draw.choice(tanks), cost=draw.choice(costs))
            for n in range(trucks)
        ],
        fact_coleta=[
            pickup(farm=n, truck=n // 2, litres=draw.choice(loads))
            for n in range(2 * trucks)
        ],
    )


@pytest.mark.parametrize(
    "job", [queries.route_consolidation_plan, queries.route_consolidation_savings]
)
def test_a_larger_area_takes_no_more_spark_jobs(spark, tmp_path, job):
    def jobs_for(trucks):
        context = spark.sparkContext
        group = f"{job.__name__}-{trucks}"
        context.setLocalProperty("spark.jobGroup.id", group)
        try:
            collect_sorted_tuples(
                job(
                    spark,
                    write_single_municipality_extract(tmp_path / str(trucks), trucks),
                )
            )
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(group))

    # Adaptive execution varies the count by a few.
    assert jobs_for(300) <= jobs_for(2) + 5


def test_a_task_and_the_whole_cluster_plan_an_area_alike(spark, tmp_path):
    data = Extract(spark, write_single_municipality_extract(tmp_path, 40))
    deliveries = routes._build_deliveries(data.pickups, data.producers, data.vehicles)
    loads = materialize(routes._build_initial_loads(deliveries))

    spread = routes._carriers_per_round(OrderedGroups(loads, routes._AREA), loads)

    assert set(routes._carriers_per_task(loads).collect()) == set(spread.collect())
