WITH scores AS (SELECT row_id, map_from_entries(list((label, confidence))) AS score FROM label_scores GROUP BY row_id)
SELECT
    row_id, description,
    (score['Organization'] > 0.5)::INTEGER AS organization_predicted,
    score['Organization'] AS organization_confidence,
    (score['Type'] > 0.5)::INTEGER AS org_type_predicted,
    score['Type'] AS org_type_confidence,
    (score['Activity'] > 0.5)::INTEGER AS activity_predicted,
    score['Activity'] AS activity_confidence,
    (score['Industry'] > 0.5)::INTEGER AS industry_predicted,
    score['Industry'] AS industry_confidence,
    (score['Country'] > 0.5)::INTEGER AS country_predicted,
    score['Country'] AS country_confidence,
    (score['Region'] > 0.5)::INTEGER AS world_region_predicted,
    score['Region'] AS world_region_confidence,
    (score['Telecoms operator'] > 0.5)::INTEGER AS telecoms_operator_predicted,
    score['Telecoms operator'] AS telecoms_operator_confidence,
    (score['Alternative service provider'] > 0.5)::INTEGER AS alt_service_provider_predicted,
    score['Alternative service provider'] AS alt_service_provider_confidence,
    (score['Vendor'] > 0.5)::INTEGER AS vendor_predicted,
    score['Vendor'] AS vendor_confidence,
    (score['Other partners'] > 0.5)::INTEGER AS other_partners_predicted,
    score['Other partners'] AS other_partners_confidence,
    (score['Other partner type'] > 0.5)::INTEGER AS other_partner_type_predicted,
    score['Other partner type'] AS other_partner_type_confidence,
    (score['Technology'] > 0.5)::INTEGER AS technology_predicted,
    score['Technology'] AS technology_confidence,
    (score['Use cases'] > 0.5)::INTEGER AS use_cases_predicted,
    score['Use cases'] AS use_cases_confidence,
    (score['Additional technologies'] > 0.5)::INTEGER AS additional_technologies_predicted,
    score['Additional technologies'] AS additional_technologies_confidence,
    (score['Main network type'] > 0.5)::INTEGER AS main_network_type_predicted,
    score['Main network type'] AS main_network_type_confidence,
    (score['Deal structure'] > 0.5)::INTEGER AS deal_structure_predicted,
    score['Deal structure'] AS deal_structure_confidence,
    (score['Value (US$m)'] > 0.5)::INTEGER AS value_usd_m_predicted,
    score['Value (US$m)'] AS value_usd_m_confidence,
    (score['Date'] > 0.5)::INTEGER AS deal_date_predicted,
    score['Date'] AS deal_date_confidence,
    s.* EXCLUDE (row_id)
FROM scores
JOIN row_summaries s USING (row_id)
JOIN new_descriptions USING (row_id)
