-- The outcome of loading all pages with the usual caps.
${pages},
${violations},
${walk},
${outcome}
