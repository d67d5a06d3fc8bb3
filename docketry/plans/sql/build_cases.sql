-- The case row of every sound document line.
WITH sound AS (
    SELECT line_id, doc, version, try_cast(doc ->> '$.caseManagementMetadata' AS JSON) AS matter,
        json_extract(doc, ['$.claimInfo.claimCoverage', '$.claimInfo.claimNumber',
        '$.claimInfo.lossState']) AS of_claim,
        json_extract(matter, ['$.matterTechId', '$.matterName', '$.clientId', '$.matterId', '$.relatedInsuranceId'])
            AS of_matter
    FROM {document_lines} WHERE reject_reason IS NULL
),
unwrapped AS (
    SELECT *, [json_extract_string(v, if(json_type(v) = 'OBJECT', '$.S', '$'))
        FOR v IN list_concat(of_claim, of_matter)] AS t
    FROM sound
),
teams AS (SELECT line_id, list(collaborator ORDER BY ordinal) AS team FROM {case_collaborators} GROUP BY line_id)
SELECT line_id, doc ->> '$.documentId' AS document_id, doc ->> '$.customerId' AS customer_id, version,
    t[4] AS matter_tech_id, t[5] AS matter_name, t[1] AS claim_coverage, t[2] AS claim_number, t[3] AS loss_state,
    regexp_replace(doc ->> '$.sendingFirm.firmName', '{space}+$', '') AS sending_firm,
    doc ->> '$.recipientCarrier.carrierCommonName' AS recipient_carrier,
    assigned_attorney, coalesce(team, []) AS assigned_case_collaborator, assigned_case_manager,
    t[6] AS client_id, client_name, t[7] AS matter_id, t[8] AS related_insurance_id
FROM unwrapped JOIN {case_people} USING (line_id) LEFT JOIN teams USING (line_id)
