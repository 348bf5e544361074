SELECT
    file_path,
    fields[list_position(header, 'timestamp')] AS "timestamp",
    fields[list_position(header, 'site')] AS site,
    fields[list_position(header, 'customeremail')] AS customeremail,
    fields[list_position(header, 'dateofbirth')] AS dateofbirth,
    fields[list_position(header, 'familyname')] AS familyname,
    fields[list_position(header, 'givennames')] AS givennames,
    fields[list_position(header, 'primaryaddress_addressline')] AS primaryaddress_addressline,
    fields[list_position(header, 'primaryaddress_city')] AS primaryaddress_city,
    fields[list_position(header, 'primaryaddress_federalstate')] AS primaryaddress_federalstate,
    fields[list_position(header, 'primaryaddress_postalcode')] AS primaryaddress_postalcode,
    fields[list_position(header, 'primaryaddress_sovereignstate')] AS primaryaddress_sovereignstate,
    fields[list_position(header, 'primaryaddress_street')] AS primaryaddress_street,
    fields[list_position(header, 'registrationdate')] AS registrationdate,
    fields[list_position(header, 'customernumber')] AS customernumber
FROM data_lines
WHERE feed = 'registrations'
