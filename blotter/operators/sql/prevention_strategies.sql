-- uses: star
SELECT primary_type, location_category, n AS incident_count,
    CAST(((20000 * arrests + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS current_arrest_rate,
    CASE WHEN primary_type ILIKE '%theft%' AND location_category = 'Street' THEN 'Install security cameras and increase bike/pedestrian patrols'
         WHEN primary_type ILIKE '%theft%' AND location_category = 'Commercial' THEN 'Business outreach program and alarm system subsidies'
         WHEN primary_type ILIKE '%battery%' AND location_category = 'Residence' THEN 'Domestic violence intervention and community mediation programs'
         WHEN primary_type ILIKE '%burglary%' THEN 'Neighborhood watch activation and property marking campaigns'
         WHEN primary_type ILIKE '%vehicle%' THEN 'Anti-theft device education and parking lot security audits'
         WHEN primary_type ILIKE '%robbery%' THEN 'Enhanced lighting in high-risk areas and targeted patrols'
         ELSE 'Community engagement and visibility patrols' END AS prevention_strategy,
    CASE WHEN arrests * 100 < n * 20 THEN 'Focus on investigation and evidence collection training' ELSE 'Maintain current enforcement approach' END AS enforcement_recommendation
FROM (SELECT primary_type, location_category, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests FROM facts GROUP BY 1, 2)
WHERE n >= 100 ORDER BY n DESC, primary_type, location_category
