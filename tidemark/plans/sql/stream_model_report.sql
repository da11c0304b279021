SELECT market_id, proxy, outcome, panel_rows, last_date, selected, feature_mean, feature_std, loading,
    explained_variance_ratio
FROM (
    SELECT *, unnest([
        'price_index', 'volatility', 'search_interest', 'social_score', 'dollar_volume', 'active_addresses',
        'onchain_usd'
    ]) AS proxy
    FROM $index_build_report
    WHERE sources_present > 0
)
LEFT JOIN $pca_loadings USING (market_id, proxy)
