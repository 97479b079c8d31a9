"""Registry of jobs by name, used by the CLI.

A batch job takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that write
tables also take an ``output_dir``. A streaming job is built from a ``StreamConfig``.
"""

from gridpanel.analytics import (
    correlations,
    generation,
    markets,
    price_series,
    prices,
    sampling,
    temperature,
)
from gridpanel.assistant import query, questions, stored_answers
from gridpanel.audits import loads as load_audits
from gridpanel.audits import records as record_audits
from gridpanel.audits import summary as summary_audits
from gridpanel.audits import weather as weather_audits
from gridpanel.audits.stations import station_bias
from gridpanel.incremental import backfill, history
from gridpanel.incremental.panel import incremental_summary_refresh, summary_changes
from gridpanel.incremental.records import upsert_prices
from gridpanel.incremental.weather import incremental_weather_refresh
from gridpanel.models import (
    forecast,
    fuel_mix,
    price_levels,
    price_rise,
    residential_price,
    wind_generation,
    wind_speed,
)
from gridpanel.plans import catalog, clean, ingest, refresh, summary, weather
from gridpanel.sources.stations import weather_request_plan
from gridpanel.streaming import jobs as streams

BATCH_JOBS = {
    job.__name__: job
    for job in (
        weather_request_plan,
        ingest.ingest_prices,
        ingest.ingest_generation,
        ingest.ingest_weather,
        clean.clean_prices,
        clean.clean_generation,
        weather.weather_daily,
        weather.weather_monthly,
        summary.state_month_summary,
        summary.state_month_panel,
        refresh.daily_refresh,
        catalog.catalog_publish,
        upsert_prices,
        incremental_weather_refresh,
        incremental_summary_refresh,
        summary_changes,
        backfill.backfill_price_year,
        history.price_revision_history,
        history.price_revision_sizes,
        history.mean_price_as_known,
        load_audits.price_load_audit,
        load_audits.generation_load_audit,
        load_audits.generation_page_verdicts,
        load_audits.weather_load_audit,
        load_audits.failed_weather_requests,
        load_audits.weather_refetch_plan,
        load_audits.feed_field_drift,
        load_audits.update_lateness,
        record_audits.malformed_records,
        record_audits.feed_repeated_keys,
        summary_audits.summary_repeated_keys,
        summary_audits.months_lost_by_summary,
        summary_audits.summary_completeness,
        summary_audits.feed_freshness,
        summary_audits.inconsistent_overall_prices,
        weather_audits.weather_gaps,
        weather_audits.implausible_weather_days,
        weather_audits.weather_month_coverage,
        weather_audits.weather_quantiles,
        weather_audits.reporting_station_counts,
        station_bias,
        query.summary_sql,
        questions.answer_question,
        questions.answer_everyday_questions,
        stored_answers.answers_from_stored_tables,
        prices.mean_price_by_state_year,
        prices.monthly_price_trend,
        prices.sector_price_comparison,
        prices.state_price_ranking,
        prices.top_residential_price_months,
        prices.newest_prices,
        price_series.price_changes,
        price_series.price_seasonality,
        price_series.price_trend_by_state,
        price_series.price_spikes,
        markets.price_peers,
        markets.price_regions,
        generation.generation_profiles,
        generation.price_by_generation_profile,
        generation.generation_totals,
        generation.leading_fuel_switches,
        generation.price_by_renewable_share,
        generation.generation_weighted_price,
        temperature.degree_days,
        temperature.gas_weather_sensitivity,
        temperature.temperature_anomalies,
        temperature.extreme_temperature_spells,
        temperature.fill_temperature_gaps,
        temperature.price_by_temperature_band,
        correlations.temperature_price_correlation,
        correlations.correlation_by_state,
        correlations.correlation_points,
        correlations.measure_correlation_matrix,
        correlations.weather_generation_correlations,
        correlations.season_adjusted_correlation,
        correlations.rank_correlation,
        sampling.scatter_sample,
        sampling.correlation_interval,
        price_levels.price_level_decomposition,
        residential_price.residential_price_model,
        forecast.price_forecast,
        price_rise.price_rise_classifier,
        wind_generation.wind_generation_model,
        wind_speed.impute_wind_speed,
        fuel_mix.fuel_mix_clusters,
    )
}

STREAM_JOBS = {
    job.__name__: job
    for job in (
        streams.stream_ingest_weather,
        streams.stream_generation_loads,
        streams.stream_clean_prices,
        streams.stream_generation_upserts,
        streams.stream_weather_daily,
        streams.stream_summary_refresh,
        streams.stream_price_alerts,
        streams.stream_load_counts,
        streams.stream_station_spells,
    )
}
